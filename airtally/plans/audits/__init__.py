"""Data quality audits that explain undercounting and overcounting in the totals."""
