"""The loan book: per-loan state accumulated from exports and subsequent file drops."""
