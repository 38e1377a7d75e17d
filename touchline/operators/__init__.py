"""Relational operators that tolerate data skew, such as one team or match dominating the input."""
