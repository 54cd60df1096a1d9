"""End-to-end jobs that read input folders and write output folders."""
