"""The mart's models and reports as DataFrame-to-DataFrame functions."""
