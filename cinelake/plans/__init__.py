"""Jobs: multi-step plans built from the operators, each taking paths as arguments."""
