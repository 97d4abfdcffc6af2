"""Jobs composed from the operators, and the query functions with the SQL that states their results."""
