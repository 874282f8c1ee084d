"""Column expressions for timestamps, session labels and bitmaps of seconds. All run inside the JVM."""
