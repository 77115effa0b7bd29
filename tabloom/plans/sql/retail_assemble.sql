SELECT * FROM assembled_sales
