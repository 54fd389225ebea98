"""DataFrame-to-DataFrame operators.  None knows a domain column name."""
