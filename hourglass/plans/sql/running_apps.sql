-- Active applications in the RUNNING state.
SELECT * FROM ({cluster_active_apps}) WHERE state = 'RUNNING'
