"""Rerunnable batch jobs. They take their sources and destinations as arguments and report through logging."""
