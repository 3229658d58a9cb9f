-- with: monthly_figures
SELECT
    * EXCLUDE (modal_year_n),
    total - lag(total) OVER (ORDER BY snapshot) AS total_change,
    with_role - lag(with_role) OVER (ORDER BY snapshot) AS with_role_change
FROM monthly_figures
