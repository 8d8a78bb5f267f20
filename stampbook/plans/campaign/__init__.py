"""The campaign that rewards a new member's first qualifying purchase."""
