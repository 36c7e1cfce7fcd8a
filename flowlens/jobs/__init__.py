"""End-to-end jobs that read from an input folder and write results to an output folder."""
