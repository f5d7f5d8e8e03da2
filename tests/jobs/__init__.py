"""End-to-end job tests, from input tables to written outputs."""
