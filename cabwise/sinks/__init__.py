"""Writers: tables, CSV and JSON files, a partitioned lake and JDBC tables."""
