-- Players numbered in the order of their first delivery.
SELECT row_number() OVER (ORDER BY first_delivered_on, playerid || '-' || console) AS player_key,
       console, playerid, first_delivered_on,
       1 + (first_delivered_on >= '2024-01-01')::INT + (first_delivered_on >= '2024-07-01')::INT AS batch_no
FROM current_players
