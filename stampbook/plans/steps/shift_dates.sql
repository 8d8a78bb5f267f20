SELECT *, created_at::DATE - 2 AS opens_on, created_at::DATE + 30 AS closes_on FROM app_members
