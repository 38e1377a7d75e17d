"""Jobs that create, load, validate, correct and reset the star schema."""
