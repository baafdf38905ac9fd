"""DataFrame -> DataFrame operators of the gaze dataflow."""
