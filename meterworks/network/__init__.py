"""Network analysis of cab movements between zones and between consecutive trips."""
