"""End-to-end jobs, from input files to saved results."""
