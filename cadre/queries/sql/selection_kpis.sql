-- with: selection_figures
SELECT * EXCLUDE (modal_year_n) FROM selection_figures
