"""DataFrame-to-DataFrame operators of the worksheet and the reports built on it."""
