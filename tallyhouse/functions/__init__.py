"""Column expressions for text, phone numbers, timestamps and numbers, using Spark built-ins."""
