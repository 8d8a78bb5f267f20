"""The daily export of point-issuing transactions, with their line items nested as JSON."""
