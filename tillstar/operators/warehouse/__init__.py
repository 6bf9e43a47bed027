"""Build the sales and returns star schemas, reports and audits from invoice lines."""
