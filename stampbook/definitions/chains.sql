-- Every way from a terminal through its lane and outlet to a partner, per snapshot.
SELECT t.snapshot_date,
       t.terminal_id AS stored_terminal,
       STRIP(t.terminal_id) AS terminal,
       outlet.participant_id AS outlet_id,
       STRIP(outlet.description) AS outlet_name,
       partner.participant_id AS partner_id,
       STRIP(partner.description) AS partner_name
FROM terminals t
JOIN participants lane
  ON lane.snapshot_date = t.snapshot_date AND lane.participant_id = t.participant_id
JOIN participants outlet
  ON outlet.snapshot_date = t.snapshot_date AND outlet.participant_id = lane.parent_id
JOIN participants partner
  ON partner.snapshot_date = t.snapshot_date AND partner.participant_id = outlet.parent_id
