"""Column expressions for time, money, text, order status and conditions."""
