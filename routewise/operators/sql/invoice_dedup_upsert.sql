SELECT DISTINCT ON (invoice_no, line_no) * FROM invoices
