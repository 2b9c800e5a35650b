-- The dashboard's line colours, by rank.
SELECT rank::INT AS rank, border_color
FROM unnest([
    '#e74c3c', '#3498db', '#2ecc71', '#f39c12', '#9b59b6', '#1abc9c', '#e67e22', '#34495e',
    '#e91e63', '#00bcd4', '#8bc34a', '#ff5722', '#607d8b', '#795548', '#9c27b0', '#03a9f4',
    '#4caf50', '#ff9800', '#c0392b', '#2980b9', '#27ae60', '#d35400', '#16a085', '#8e44ad',
    '#e67e22'
]) WITH ORDINALITY AS palette(border_color, rank)
