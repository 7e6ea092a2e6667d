"""Column expressions for timestamps, money, order items and text. All run inside the JVM."""
