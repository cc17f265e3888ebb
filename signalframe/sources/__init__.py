"""Table readers, the two text-feed decoders with quarantine reasons, and the outbound encoders."""
