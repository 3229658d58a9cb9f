-- with: latest_roster, latest_roster_panels
SELECT
    snapshot,
    [
        'Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho',
        'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'
    ][right(snapshot, 2)::INTEGER] || ' de ' || left(snapshot, 4) AS snapshot_label,
    latest_roster_panels.*
FROM latest_roster_panels, (SELECT max(snapshot) AS snapshot FROM latest_roster)
