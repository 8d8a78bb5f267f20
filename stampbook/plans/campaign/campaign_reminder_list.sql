SELECT * FROM reminders
