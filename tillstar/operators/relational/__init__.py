"""Row numbering, joins and ranking that stay distributed under heavy key skew."""
