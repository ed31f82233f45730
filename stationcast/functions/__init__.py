"""Column expressions. Those applied to many columns are built as SQL strings, which are cheap to send to the JVM."""
