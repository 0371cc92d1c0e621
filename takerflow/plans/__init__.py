"""The jobs: one function per query, taking a session and the folder of landed tables."""
