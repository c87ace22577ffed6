"""Jobs that keep results current while load files keep arriving."""
