"""Tables updated incrementally across runs. Each applies loads exactly once and tolerates interrupted runs."""
