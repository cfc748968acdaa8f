"""DataFrame-to-DataFrame analytics: count gating, grid, particles, arrivals, telemetry, scans."""
