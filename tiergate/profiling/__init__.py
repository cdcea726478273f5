"""Data profiling to find quality issues that the four rules miss and to inform new rules."""
