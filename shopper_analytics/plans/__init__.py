"""End-to-end analyses composed from the operators, one function per job."""
