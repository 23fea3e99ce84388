"""Column expressions for payload fields, value parsing, exact money arithmetic and UTC dates."""
