"""Reading and writing store tables, upload files and workbooks."""
