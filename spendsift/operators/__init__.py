"""DataFrame operators for cleaning, labelling, splitting, profiling and scoring."""
