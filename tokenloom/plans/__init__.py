"""Pipeline jobs that compose operators, write their output and report the results."""
