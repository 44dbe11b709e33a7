-- needs: dashboard_figures
SELECT metric, value FROM dashboard_figures WHERE dimension IS NULL
