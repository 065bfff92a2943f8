"""Column helpers shared by operators: key selection, id assignment, latest change."""
