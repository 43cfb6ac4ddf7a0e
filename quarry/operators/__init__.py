"""DataFrame-to-DataFrame operators: relational, event-time, hierarchy,
statistics and regression building blocks."""
