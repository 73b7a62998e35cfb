-- The channel dimension.
SELECT channel_id, channel_name FROM dim_channel
