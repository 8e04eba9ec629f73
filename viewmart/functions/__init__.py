"""Column expressions for URLs, timestamps, JSON payloads and sketches.

All of them use Spark's built-in functions, so they run inside the JVM. They return null
for invalid input instead of raising.
"""
