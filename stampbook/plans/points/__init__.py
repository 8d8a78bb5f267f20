"""Points liability: member balances, ageing and clearing between partners."""
