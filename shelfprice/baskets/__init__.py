"""Market basket analysis: item associations, traffic drivers and basket coverage."""
