"""Table builds, checks, reports and loads composed from the operators."""
