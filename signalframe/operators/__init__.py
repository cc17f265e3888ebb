"""DataFrame-to-DataFrame operators: window sums, channels, phase, fan-out, gain, lateness, the point store."""
