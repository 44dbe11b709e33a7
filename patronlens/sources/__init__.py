"""Data sources and sinks: feed definitions, input files and stored tables."""
