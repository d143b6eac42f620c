"""Dashboard reports. Each consists of a DataFrame transformation and a job that runs it on a folder of input tables."""
