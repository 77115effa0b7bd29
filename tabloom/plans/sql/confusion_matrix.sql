SELECT * FROM confusion_cells
