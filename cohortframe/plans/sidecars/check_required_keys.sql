-- uses: merged_members
SELECT path, key_name, lab, origin FROM merged_members JOIN sidecars USING (path) WHERE text_value = 'REQUIRED'
