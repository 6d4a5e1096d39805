"""Jobs composed from the operators: research, history book, live extension, daily update."""
