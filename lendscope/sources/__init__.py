"""Reading raw inputs and landing, publishing and storing tables."""
