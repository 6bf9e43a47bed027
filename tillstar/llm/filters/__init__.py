"""Document filters for toxicity, quality, licences and benchmark contamination."""
