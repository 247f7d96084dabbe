"""End-to-end jobs: bulk loads, database loads, and the named jobs run over a table folder."""
