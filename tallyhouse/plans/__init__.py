"""End-to-end jobs that chain sources, operators and reports and control what is written."""
