"""Blood test results. A panel is one report on one sample, with a string column per test."""
