"""Writers: tables, report datasets and spreadsheet workbooks."""
