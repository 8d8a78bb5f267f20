SELECT card_no, label FROM active_members
