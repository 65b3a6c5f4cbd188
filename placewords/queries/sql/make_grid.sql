SELECT request_id, cell_id, cell_row, cell_col, tlx, tly, brx, bry
FROM grid_cells WHERE request_id IS NOT NULL
