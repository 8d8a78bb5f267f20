SELECT card_no, past_spend, actual_spend FROM active_members
