"""Domain-agnostic DataFrame operators. Each handles data skew, where one key holds most of the rows."""
